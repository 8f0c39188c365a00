-- Chats whose client is NULL or absent from accounts.
select distinct conversation_id, client_id, created_at_utc,
       case when client_id is null then 'null_client' else 'unknown_client' end as reason
from chats where client_id is null or client_id not in (select client_id from accounts)
