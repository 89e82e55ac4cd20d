-- One '@', text before it, an interior dot after it and no white space.
len(string_split($1, '@')) = 2 AND $1 LIKE '_%@_%._%' AND NOT regexp_matches($1, '[\t-\r\x85\pZ]')
