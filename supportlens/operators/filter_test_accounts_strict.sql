-- Chat rows whose account flag is exactly false.
select c.conversation_id, c.client_id
from chats c join accounts a on a.client_id = c.client_id
where a.is_test_account = false
