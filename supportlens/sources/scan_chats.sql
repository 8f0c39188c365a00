-- Every chats row as stored.
select * from chats
