-- Overlapping band pairs, and bands whose minimum exceeds the maximum.
SELECT a.classification_id AS band_a, b.classification_id AS band_b,
       a.classification AS label_a, b.classification AS label_b
FROM class_bands a JOIN class_bands b ON a.classification_id < b.classification_id
 AND greatest(a.min_credits, b.min_credits) <= least(a.max_credits, b.max_credits)
UNION ALL
SELECT classification_id, NULL, classification, NULL FROM class_bands WHERE min_credits > max_credits
