-- 1 to 3 for the three email types, mildest first; otherwise null.
list_position(['Send First Warning', 'Send Last Warning', 'Send Suspension Notice'], $1)
