-- One row per conversation.
select distinct * from chats
