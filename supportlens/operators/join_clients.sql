-- Chat rows with their account's test flag, inner join, rows as stored.
select c.conversation_id, c.client_id, a.is_test_account
from chats c join accounts a on a.client_id = c.client_id
