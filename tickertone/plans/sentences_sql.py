"""DuckDB reference SQL for the text-scoring queries."""

from tickertone.plans.common_sql import sentences, text_scores, tokens, to_utc

SENTENCE_CLASSES = f"""
    SELECT doc_id, sentence_no, sentence, sentence_length, n_tokens, sentence_class
    FROM post_docs JOIN {sentences("post_docs")} USING (text)"""

POST_SENTIMENT_SCORES = f"""
    SELECT post_id, {to_utc("received_at")} AS received_at, coalesce(n_sentences, 0) AS n_sentences,
           weighted_sentiment, dominant_sentiment
    FROM statuses LEFT JOIN {text_scores("statuses")} USING (text)"""

LEXICON_CONFUSION = f"""
    WITH words AS (
        SELECT sentence_id, rating, unnest(list_append({tokens("sentence")}, NULL)) AS word
        FROM rated_sentences),
    scored AS (
        SELECT sentence_id, rating, least(4, greatest(0, 2 + coalesce(sum(polarity), 0))) predicted
        FROM words LEFT JOIN lexicon USING (word) GROUP BY sentence_id, rating),
    cells AS (SELECT (cell // 5)::INT AS rating, (cell % 5)::INT predicted FROM range(25) t(cell))
    SELECT rating, predicted, count(sentence_id) AS n,
           n / nullif(sum(count(sentence_id)) OVER (PARTITION BY rating), 0) AS share
    FROM cells LEFT JOIN scored USING (rating, predicted) GROUP BY rating, predicted"""
