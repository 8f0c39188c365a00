-- One row per part.
select distinct * from chat_parts
