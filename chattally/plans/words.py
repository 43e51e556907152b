"""Message tokenization and word frequency reports, overall, by server and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.functions import text
from chattally.jobs.count_tables import CountTables
from chattally.operators import counts, stop_list, vocabulary, words
from chattally.plans.common import (
    MESSAGE_WORDS,
    MONTH_EXPR,
    scratch_store,
    build_tokens_sql,
    build_words_sql,
)
from chattally.sources.dataset import Dataset


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages on apostrophes and whitespace into one timestamped row per raw token."""
    token = F.explode(text.tokens("message")).alias("token")
    return Dataset(spark, data_dir).messages.select("sent_at", token)


MESSAGE_TOKENS_SQL = f"SELECT sent_at, token FROM {build_tokens_sql('messages')}"


def token_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw token with its count and normalized word, which may be empty."""
    token_counts = words.count_items(
        Dataset(spark, data_dir).messages, text.tokens, "token"
    )
    return token_counts.select(
        "token", text.normalize_token("token").alias("word"), "count"
    )


TOKEN_SPELLINGS_SQL = f"""
    SELECT token, word, count(*) AS count FROM {build_tokens_sql("messages")} GROUP BY token, word
"""


def message_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one timestamped row per normalized word occurrence, excluding stop words.

    All word reports aggregate these rows. See ``functions.text`` for the tokenization rules.
    """
    dataset = Dataset(spark, data_dir)
    return words.message_words(dataset.messages, dataset.stop_words, keep=["sent_at"])


MESSAGE_WORDS_SQL = f"SELECT sent_at, word FROM {MESSAGE_WORDS}"


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored word table from the archive and return it.

    This is the batch equivalent of ``stream_word_counts``, for an initial load or a rule change.
    """
    dataset = Dataset(spark, data_dir)
    count_tables = CountTables(scratch_store(spark), ["word"])
    return count_tables.rebuild(dataset.messages, dataset.stop_words)["word"].read()


WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM {MESSAGE_WORDS} GROUP BY word"


def word_counts_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, preserving accented letters and non-Latin scripts.

    Typographic apostrophes and Unicode whitespace also act as delimiters, and accented stop words
    can match. Composed and decomposed forms are counted as different words.
    """
    dataset = Dataset(spark, data_dir)
    return counts.word_counts(dataset.messages, dataset.stop_words, text.UNICODE)


UNICODE_WORD_COUNTS_SQL = r"""
    SELECT lower(regexp_replace(token, '[^\pL\pM\pN_]', '', 'g')) AS word, count(*) AS count
    FROM (SELECT unnest(regexp_split_to_array(message, '[''\x{2019}\t-\r\pZ]')) AS token
          FROM messages)
    WHERE word <> '' AND word NOT IN (SELECT listed.word FROM stop_words AS listed)
    GROUP BY word
"""


def readable_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts with each word's most frequent spelling, including non-ASCII letters."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.readable_word_counts(dataset.messages, dataset.stop_words)


READABLE_WORD_COUNTS_SQL = rf"""
    SELECT word, lower(regexp_replace(token, '[^\pL\pM\pN_]', '', 'g')) AS spelling,
           sum(count(*)) OVER (PARTITION BY word)::BIGINT AS count
    FROM {MESSAGE_WORDS} GROUP BY word, spelling
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, spelling) = 1
"""


def audit_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stop word can match and how many occurrences it removes.

    Stop words are compared verbatim with normalized words, so an entry with an uppercase letter,
    an accent or a hyphen never matches.
    """
    dataset = Dataset(spark, data_dir)
    return stop_list.audit_stop_words(dataset.messages, dataset.stop_words)


STOP_WORD_AUDIT_SQL = f"""
    SELECT word, line_count, regexp_full_match(word, '[a-z0-9_]+') AS can_match,
           coalesce(removed, 0) AS removed_count
    FROM (SELECT word, count(*) AS line_count FROM stop_words GROUP BY word)
    LEFT JOIN (SELECT word, count(*) AS removed FROM {build_tokens_sql("messages")}
               WHERE word <> '' GROUP BY word) USING (word)
"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest stop words: normalized forms of existing entries, and words in 1%+ of messages.

    The former are not filtered because normalization drops accented letters: ``trs`` does not
    match the accented French word in the list. The latter are too common to be informative.
    """
    dataset = Dataset(spark, data_dir)
    return stop_list.stop_word_candidates(dataset.messages, dataset.stop_words)


_NUMBERED_WORDS = build_words_sql(
    "(SELECT message, row_number() OVER () AS message_no FROM messages)"
)
STOP_WORD_CANDIDATES_SQL = rf"""
    SELECT word, message_count, message_count / (SELECT count(*) FROM messages) AS share,
           word IN (SELECT lower(regexp_replace(word, '\W', '', 'g')) FROM stop_words)
               AS is_cleaned_entry
    FROM (SELECT word, count(DISTINCT message_no) AS message_count
          FROM {_NUMBERED_WORDS} GROUP BY word)
    WHERE is_cleaned_entry OR 100 * message_count >= (SELECT count(*) FROM messages)
"""


def top_words_per_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per server.

    The largest servers dominate the global ranking, so each server is ranked separately.
    """
    dataset = Dataset(spark, data_dir)
    return vocabulary.top_words_per_server(dataset.messages, dataset.stop_words)


TOP_WORDS_PER_SERVER_SQL = f"""
    SELECT server_id,
           row_number() OVER (PARTITION BY server_id ORDER BY count(*) DESC, word)::INT AS place,
           word, count(*) AS count
    FROM {MESSAGE_WORDS} WHERE server_id <> '' GROUP BY server_id, word QUALIFY place <= 10
"""


def server_signature_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive words per server, ranked by TF-IDF.

    The score is ``count * ln(total servers / servers using the word)``. Words used by every server
    are excluded.
    """
    dataset = Dataset(spark, data_dir)
    return vocabulary.signature_words(dataset.messages, dataset.stop_words)


SIGNATURE_WORDS_SQL = f"""
    WITH counts AS (
        SELECT server_id, word, count(*) AS count,
               count(*) OVER (PARTITION BY word) AS server_count,
               count(DISTINCT server_id) OVER () AS servers
        FROM {MESSAGE_WORDS} WHERE server_id <> '' GROUP BY server_id, word)
    SELECT server_id,
           row_number() OVER (PARTITION BY server_id ORDER BY round(score, 6) DESC, word)::INT
               AS place,
           word, count, server_count, score
    FROM (SELECT *, count * ln(servers / server_count) AS score FROM counts)
    WHERE server_count < servers QUALIFY place <= 10
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten words by month-over-month growth.

    The score is ``count / (previous_count + 10)``. The smoothing term keeps rare words, such as
    one going from one use to three, from ranking first.
    """
    dataset = Dataset(spark, data_dir)
    return vocabulary.trending_words(dataset.messages, dataset.stop_words)


TRENDING_WORDS_SQL = f"""
    WITH counts AS (
        SELECT date_trunc('month', sent_at) AS start, word, count(*) AS count
        FROM {MESSAGE_WORDS} WHERE sent_at IS NOT NULL GROUP BY ALL),
    compared AS (
        SELECT strftime(this.start, '%Y-%m') AS month, this.word, this.count,
               coalesce(before.count, 0) AS previous_count,
               this.count / (previous_count + 10) AS score
        FROM counts AS this LEFT JOIN counts AS before
            ON before.word = this.word AND before.start + INTERVAL 1 MONTH = this.start)
    SELECT month, row_number() OVER (PARTITION BY month ORDER BY score DESC, word)::INT AS place,
           word, count, previous_count, score
    FROM compared WHERE count > previous_count QUALIFY place <= 10
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new words added to the word table each month.

    The word table and its streaming state never evict words, so use this for capacity planning.
    """
    dataset = Dataset(spark, data_dir)
    return vocabulary.vocabulary_growth(dataset.messages, dataset.stop_words)


VOCABULARY_GROWTH_SQL = f"""
    SELECT *, sum(new_words) OVER (ORDER BY month)::BIGINT AS vocabulary_size
    FROM (SELECT month, count(*) AS word_count, count(DISTINCT word) AS distinct_words,
                 count(DISTINCT word) FILTER (month = first_month) AS new_words
          FROM (SELECT {MONTH_EXPR} AS month, word, min(month) OVER (PARTITION BY word) AS first_month
                FROM {MESSAGE_WORDS} WHERE sent_at IS NOT NULL)
          GROUP BY month)
"""


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigrams that occur at least five times, with their counts and lift.

    Bigrams are formed after stop word removal. A ``lift`` of 1 is what chance would predict, and
    collocations score much higher.
    """
    dataset = Dataset(spark, data_dir)
    return vocabulary.word_pairs(dataset.messages, dataset.stop_words)


WORD_PAIRS_SQL = f"""
    SELECT first_word, second_word, count(*) AS count,
           count(*) * sum(count(*)) OVER ()
               / (sum(count(*)) OVER (PARTITION BY first_word)
                  * sum(count(*)) OVER (PARTITION BY second_word)) AS lift
    FROM (SELECT word AS first_word,
                 lead(word) OVER (PARTITION BY message_no ORDER BY token_no) AS second_word
          FROM {_NUMBERED_WORDS})
    WHERE second_word IS NOT NULL GROUP BY first_word, second_word QUALIFY count(*) >= 5
"""
