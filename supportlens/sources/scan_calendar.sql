-- Every calendar row as stored.
select * from calendar_days
