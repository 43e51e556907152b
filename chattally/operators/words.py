"""Tokenization, stop word removal and counting shared by all word reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.functions import text
from chattally.functions.text import ASCII, Alphabet
from chattally.workspace import materialize


def drop_stop_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove rows whose ``word`` exactly matches a stop word. Stop words are not normalized."""
    return words.join(stop_words, "word", "left_anti").select(*words.columns)


def message_words(
    messages: DataFrame,
    stop_words: DataFrame,
    keep: Sequence[Column | str] = (),
    alphabet: Alphabet = ASCII,
) -> DataFrame:
    """Return one row per ``word`` occurrence with the ``keep`` columns. Supports streaming."""
    return drop_stop_words(_explode_words(messages, keep, alphabet), stop_words)


def count_words(
    messages: DataFrame,
    stop_words: DataFrame,
    per: Sequence[Column | str] = (),
    alphabet: Alphabet = ASCII,
) -> DataFrame:
    """Count occurrences of each ``word``, grouped by the ``per`` columns. Supports streaming.

    Stop words are removed by an anti join on the counts. Spark pushes that join below the
    aggregation only if the list is small enough to broadcast, so unaggregated occurrences are
    never shuffled.
    """
    occurrences = _explode_words(messages, per, alphabet)
    return drop_stop_words(
        occurrences.groupBy(*occurrences.columns).count(), stop_words
    )


def count_items(
    messages: DataFrame, extractor: Callable[[str], Column], item_col: str
) -> DataFrame:
    """Count the items that ``extractor`` finds across all messages. Items must not span a space.

    Chat text is repetitive, so space-delimited tokens are counted first, without a regex, and
    ``extractor`` then runs once per distinct token. This halves the cost of counting words.
    """
    return (
        messages.select(F.explode(F.split("message", " ")).alias("piece"))
        .groupBy("piece")
        .count()
        .select(F.explode(extractor("piece")).alias(item_col), "count")
        .groupBy(item_col)
        .agg(F.sum("count").alias("count"))
    )


def word_sequences(
    messages: DataFrame, stop_words: DataFrame, max_inlined: int = 10_000
) -> DataFrame:
    """Tokenize each message into a ``words`` array, removing stop words and preserving order.

    Up to ``max_inlined`` stop words are inlined in the query plan as a hash set, which avoids a
    shuffle. A longer list is anti-joined against the exploded words, and the arrays are rebuilt.
    """
    sequences = messages.select(text.words("message").alias("words"))
    stop_word_rows = stop_words.filter(text.is_word("word")).take(max_inlined + 1)
    if len(stop_word_rows) <= max_inlined:
        in_list_sql = ", ".join(["''", *(f"'{row.word}'" for row in stop_word_rows)])
        filtered_words = F.expr(f"filter(words, word -> word NOT IN ({in_list_sql}))")
        return sequences.select(filtered_words.alias("words"))
    ordered_words = F.sort_array(F.collect_list(F.struct("position", "word")))
    return (
        materialize(sequences.withColumn("message_no", F.monotonically_increasing_id()))
        .select("message_no", F.posexplode("words").alias("position", "word"))
        .transform(drop_stop_words, stop_words)
        .groupBy("message_no")
        .agg(ordered_words["word"].alias("words"))
        .select("words")
    )


def _explode_words(
    messages: DataFrame, keep: Sequence[Column | str], alphabet: Alphabet
) -> DataFrame:
    projected = messages.select(*keep, "message")
    return projected.withColumn(
        "word", F.explode(text.words("message", alphabet))
    ).drop("message")
