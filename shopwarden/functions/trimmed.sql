-- A text without the Unicode white space around it.
regexp_replace($1, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
