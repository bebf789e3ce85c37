-- Distinct stop words.
SELECT DISTINCT line AS word FROM stopword_lines
