-- A pattern for the Unicode white space at either end of a text.
'^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$'
