-- DuckDB counts edits in bytes, so each pair of texts is first rewritten in one-byte letters.
SELECT * EXCLUDE (letters),
       CASE WHEN letters IS NULL THEN levenshtein(one, other)
            ELSE levenshtein(
                array_to_string([chr(list_position(letters, c)) FOR c IN split(one, '')], ''),
                array_to_string([chr(list_position(letters, c)) FOR c IN split(other, '')], '')
            ) END AS edits
FROM (
    SELECT *,
           CASE WHEN strlen(one || other) > length(one || other)
                THEN list_distinct(split(one || other, '')) END AS letters
    FROM pairs
)
