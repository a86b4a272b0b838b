-- Lexicon and lemma entries that would duplicate tokens, conflict, or never match one token.
SELECT 'duplicate' AS problem, kind, term FROM lexicon GROUP BY kind, term HAVING count(*) > 1
UNION ALL
SELECT 'conflict', kind, term FROM lexicon WHERE kind IN ('brand', 'topic')
GROUP BY kind, term HAVING count(DISTINCT value) > 1
UNION ALL
SELECT DISTINCT 'unmatchable', kind, term FROM lexicon
WHERE kind IN ('negator', 'stopword', 'slang_pos', 'slang_neg', 'profanity', 'brand', 'topic')
  AND NOT regexp_full_match(term, '[а-яё]+')
UNION ALL
SELECT 'lemma_dup', 'lemmas', word FROM lemmas GROUP BY word HAVING count(*) > 1
