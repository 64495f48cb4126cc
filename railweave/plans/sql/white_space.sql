-- The characters that are trimmed from text.
SELECT string_agg(chr(code::INTEGER), '') AS blanks
FROM (
    SELECT unnest(range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
                  || [8232, 8233, 8239, 8287, 12288]) AS code
)
