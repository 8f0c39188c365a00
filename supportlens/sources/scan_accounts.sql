-- Every account row as stored.
select * from accounts
