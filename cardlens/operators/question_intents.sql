-- question_intents
SELECT question_id, merchant_id,
  CASE
    WHEN contains(lower(question_text), 'revenue') OR contains(lower(question_text), 'weekend') THEN 'revenue'
    WHEN contains(lower(question_text), 'fraud') OR contains(lower(question_text), 'risk') THEN 'fraud'
    WHEN contains(lower(question_text), 'repeat') OR contains(lower(question_text), 'retention') OR contains(lower(question_text), 'loyalty') THEN 'retention'
    WHEN contains(lower(question_text), 'category') OR contains(lower(question_text), 'product') OR contains(lower(question_text), 'performing') THEN 'category'
    WHEN contains(lower(question_text), 'industry') OR contains(lower(question_text), 'benchmark') OR contains(lower(question_text), 'compare') THEN 'benchmark'
    WHEN contains(lower(question_text), 'segment') OR contains(lower(question_text), 'customer') THEN 'segments'
    ELSE 'general'
  END AS intent
FROM assistant_questions
WHERE question_text IS NOT NULL AND NOT regexp_matches(question_text, '^[\s\x0B\pZ]*$')
