-- One score per lexicon term.
WITH lex AS (
  SELECT replace(regexp_replace(substr(line, instr(line, chr(9)) + 1), chr(13) || '$', ''), '#', '') AS term,
         max(TRY_CAST(split_part(line, chr(9), 1) AS DECIMAL(20,10))) AS score
  FROM lexicon_lines
  WHERE instr(line, chr(9)) > 0 AND TRY_CAST(split_part(line, chr(9), 1) AS DECIMAL(20,10)) IS NOT NULL
  GROUP BY 1)
SELECT term, CAST(score AS DOUBLE) AS score FROM lex
