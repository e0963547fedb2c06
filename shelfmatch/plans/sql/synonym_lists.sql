SELECT word, list(DISTINCT synonym ORDER BY synonym) AS synonyms
FROM (
    SELECT lower(a.lemma) AS word,
        trim(regexp_replace(
            regexp_replace(translate(lower(b.lemma), '_-', '  '), '[^a-z ]', '', 'g'), ' +', ' ', 'g'
        )) AS synonym
    FROM thesaurus a JOIN thesaurus b USING (synset_id)
)
WHERE synonym NOT IN ('', word)
GROUP BY word
