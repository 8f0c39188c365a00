-- Distinct chats of known clients whose test flag is not true.
select distinct conversation_id, client_id from chats where client_id in (select client_id from accounts where is_test_account is distinct from true)
