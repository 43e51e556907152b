import re
from itertools import product
from random import Random

from chattally.llm.substring_dedup import SpanRule, remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_key,
    create_documents_df,
    generate_text,
    create_documents_df_with_ids,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

WHOLE_SENTENCE_RULE = SpanRule(run_on_words=10**9)
SENTENCE_PAIR_RULE = SpanRule(sentences=2, least_words=1)


def extract_spans(sentences, rule):
    def meets_min_length(span):
        word_count = sum(map(len, sentences[slice(*span)]))
        meets_target_size = (
            span[1] - span[0] >= rule.sentences or word_count >= rule.enough_words
        )
        return meets_target_size and word_count >= rule.least_words

    spans = set()
    for i in range(len(sentences)):
        forward_spans = ((i, end) for end in range(i + 1, len(sentences) + 1))
        backward_spans = ((start, i + 1) for start in range(i, -1, -1))
        spans |= {
            next(filter(meets_min_length, candidates), None)
            for candidates in (forward_spans, backward_spans)
        }
    return spans - {None}


def brute_force_dedup(texts, rule):
    """Return the words remaining in each text after removing duplicate spans."""
    seen, retained_words = set(), []
    for text in texts:
        sentences = [
            tokens
            for part in re.split(r"(?<=[.!?]) |\n", text)
            if (tokens := part.split())
        ]
        duplicate_indices = set()
        for start, end in sorted(extract_spans(sentences, rule)):
            span = tuple(word for tokens in sentences[start:end] for word in tokens)
            if span in seen:
                duplicate_indices.update(range(start, end))
            seen.add(span)
        retained_words.append(
            [
                w
                for i, tokens in enumerate(sentences)
                if i not in duplicate_indices
                for w in tokens
            ]
        )
    return retained_words


def test_matches_sequential_brute_force_dedup(spark):
    rng = Random(1)
    passages = [generate_text(rng, rng.randint(5, 90)) for _ in range(30)]
    texts = [
        rng.choice(" \n").join(
            rng.choice([passages[0], rng.choice(passages), generate_text(rng, 40)])
            for _ in range(rng.randint(1, 5))
        )
        for _ in range(700)
    ]
    long_text = generate_text(rng, 100_000)
    texts += [f"{long_text} {passages[1]} {long_text[:5000]}", long_text]
    actual = collect_by_key(
        remove_repeated_spans(create_documents_df(spark, texts), WHOLE_SENTENCE_RULE)
    )
    retained_words = [actual[doc_id]["text"].split() for doc_id in range(len(texts))]
    assert retained_words == brute_force_dedup(texts, WHOLE_SENTENCE_RULE)


def test_detects_mid_sentence_duplicates_and_preserves_other_texts(spark):
    rng = Random(2)
    passages = [generate_text(rng, 51).rstrip(".") for _ in range(300)]
    passages += [" ".join(words(rng, 51)) for _ in range(100)]
    texts_with_duplicates = [
        f"{generate_text(rng, 50)[:-1]} {passage} {generate_text(rng, 50)}"
        for passage in passages * 2
    ]
    clean_texts = [
        generate_text(rng, 300) + "\nThanks. Read more. All rights reserved."
        for _ in range(200)
    ]
    texts = [*texts_with_duplicates[:400], *clean_texts, *texts_with_duplicates[400:]]
    actual = collect_by_key(remove_repeated_spans(create_documents_df(spark, texts)))
    assert all(actual[doc_id]["text"] == texts[doc_id] for doc_id in range(600))
    false_negatives = [
        n for n, passage in enumerate(passages) if passage in actual[600 + n]["text"]
    ]
    assert false_negatives == []


def test_detects_51_word_duplicate_regardless_of_edge_fragment_lengths(spark):
    rng, passages = Random(3), []
    for head_length, tail_length in product(range(1, 25), repeat=2):
        sentence_ends = {
            head_length,
            (head_length + 51 - tail_length) // 2,
            51 - tail_length,
        }
        punctuated_words = [
            word + "." * (n in sentence_ends)
            for n, word in enumerate(words(rng, 51), 1)
        ]
        passages.append(" ".join(punctuated_words))
    duplicates = [
        " ".join([*words(rng, 3), passage, *words(rng, 3)]) for passage in passages
    ]
    actual = collect_by_key(
        remove_repeated_spans(create_documents_df(spark, passages + duplicates))
    )
    assert [actual[n]["text"] for n in range(len(passages))] == passages
    assert [
        n
        for n, passage in enumerate(passages, len(passages))
        if passage in actual[n]["text"]
    ] == []


def test_exact_duplicate_becomes_empty_text(spark):
    texts = [generate_text(Random(n), 20 + n) for n in range(200)]
    deduplicated_df = remove_repeated_spans(
        create_documents_df(spark, texts * 2)
    ).select("doc_id", "text")
    assert collect_sorted_rows(deduplicated_df) == list(enumerate(texts + [""] * 200))


def test_splits_run_on_sentence_of_single_repeated_word(spark):
    repeated_words_df = create_documents_df(
        spark, [f"echo{n} " * 60 for n in range(20)]
    )
    deduplicated_df = remove_repeated_spans(repeated_words_df).select("doc_id", "text")
    assert collect_sorted_rows(deduplicated_df) == [(n, f"echo{n}") for n in range(20)]


def test_reports_removed_spans_and_preserves_line_breaks(spark):
    texts = [
        "Un été. Deux!",
        'Début. Un  été.\nDeux!\nFin "là." Un été. Deux!',
        "Un été. Deux!\n",
    ]
    actual = collect_by_key(
        remove_repeated_spans(create_documents_df(spark, texts), SENTENCE_PAIR_RULE)
    )
    assert [actual[n]["text"] for n in range(3)] == [texts[0], 'Début.\nFin "là."', ""]
    assert (actual[1]["n_sentences"], actual[1]["n_removed_sentences"]) == (6, 4)
    removed_texts = [
        texts[1].encode()[span["start"] : span["end"]].decode()
        for span in actual[1]["removed"]
    ]
    assert removed_texts == ["Un  été.\nDeux!", "Un été. Deux!"]


def test_edge_case_texts_are_unchanged(spark):
    actual = collect_by_key(
        remove_repeated_spans(create_documents_df(spark, EDGE_CASE_TEXTS * 2))
    )
    assert [actual[n]["text"] for n in range(len(actual))] == EDGE_CASE_TEXTS * 2
    for row in actual.values():
        assert bool(row["n_sentences"]) == bool(WORD_PATTERN.search(row["text"] or ""))


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "A. B. A. B."),
        (1, "A. B."),
        (1, "A. B."),
        (2, "A. B."),
        (2, "A. B."),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df_with_ids(spark, rows),
        "repeats",
        "fields",
        "first",
        "removed",
    )
    deduplicated_df = remove_repeated_spans(documents_df, SENTENCE_PAIR_RULE)
    assert deduplicated_df.columns == [
        *documents_df.columns,
        "n_sentences",
        "n_removed_sentences",
    ]
    assert collect_sorted_rows(
        deduplicated_df.select("doc_id", "text", "repeats", "fields")
    ) == [
        (doc_id, text, "mine", "mine")
        for doc_id, text in [
            (None, "A. B."),
            (1, "A. B."),
            (1, "A. B."),
            (2, ""),
            (2, ""),
        ]
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []
