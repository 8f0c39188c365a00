-- Distinct chats per normalised state label against the open flag.
with c as (select distinct conversation_id, status_label, is_currently_open from chats)
select lower(regexp_replace(status_label, '^\s+|\s+$', '', 'g')) as status, count(*) as chat_count,
       count(*) filter (where is_currently_open) as open_flag_true_count,
       count(*) filter (where is_currently_open is null) as open_flag_null_count
from c group by 1
