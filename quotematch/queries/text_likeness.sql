-- The trigram similarity of every two texts that share a trigram.
WITH entries AS (
    SELECT text, len(trigrams) AS size, unnest(trigrams) AS trigram FROM ${text_trigrams}
)
SELECT a.text, b.text AS other_text, count(*) / (a.size + b.size - count(*)) AS likeness
FROM entries a JOIN entries b USING (trigram)
GROUP BY a.text, b.text, a.size, b.size
