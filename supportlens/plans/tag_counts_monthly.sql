-- Real chats per creation month carrying each normalised tag.
with rc as (select distinct conversation_id, created_at_utc, tags from chats where client_id in (select client_id from accounts where is_test_account is distinct from true)),
tagged as (
    select distinct conversation_id, cast(date_trunc('month', cast(created_at_utc as date)) as date) as month_start,
           lower(regexp_replace(t, '^\s+|\s+$', '', 'g')) as tag
    from (select conversation_id, created_at_utc, unnest(tags) as t from rc)
)
select month_start, tag, count(*) as chat_count from tagged where tag is not null and tag <> '' group by 1, 2
