-- Every chat_parts row as stored.
select * from chat_parts
