"""Tests for sentence span deduplication, checked against a sequential reference implementation."""

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tillbook.llm.sentence_dedup import (
    SpanConfig,
    remove_repeated_sentences,
    split_sentences,
)

PASSAGE = "The mill stands by the river. Its wheel has long been still. Nobody goes there now. "


def reference_sentence_dedup(texts):
    seen, cleaned = set(), []
    for text in texts:
        sentences, removed = split_sentences(text or ""), set()
        for start, end in SpanConfig().spans(
            [len(sentence.strip()) for sentence in sentences]
        ):
            span = tuple(sentence.strip() for sentence in sentences[start:end])
            if span in seen:
                removed.update(range(start, end))
            seen.add(span)
        deduped_text = "".join(
            sentence for index, sentence in enumerate(sentences) if index not in removed
        )
        cleaned.append((deduped_text if removed else text, len(removed)))
    return cleaned


def test_sentence_splitting_is_lossless():
    text = ' \nHe said "Go." Then 3.5 km!\n\nA line\n東京。大阪！end'
    assert split_sentences(text) == [
        ' \nHe said "Go." ',
        "Then 3.5 km!\n\n",
        "A line\n",
        "東京。",
        "大阪！",
        "end",
    ]


def test_sliding_window_covers_short_sentences_and_shrinks_for_long_ones():
    assert SpanConfig().spans([20] * 5) == [(0, 3), (1, 4), (2, 5)]
    assert SpanConfig().spans([4, 4, 4, 93, 4, 4, 4]) == [
        (0, 3),
        (1, 4),
        (2, 5),
        (3, 6),
        (4, 7),
    ]
    assert SpanConfig().spans([200, 10]) == [(0, 1), (0, 2)]
    assert [SpanConfig().spans([4] * count) for count in range(4)] == [
        [],
        [(0, 1)],
        [(0, 2)],
        [(0, 3)],
    ]


def test_keeps_only_first_occurrence_of_passage(spark):
    texts = [
        "Yes. No. Maybe.",
        "Start. " + PASSAGE,
        "Other.\n" + PASSAGE + "End.",
        PASSAGE,
        "Yes. No. Maybe.",
    ]
    result = collect_sorted_by_id(
        remove_repeated_sentences(make_documents_df(spark, texts))
    )
    assert [row.text for row in result] == [texts[0], texts[1], "Other.\nEnd.", "", ""]
    assert [row.n_removed_chars for row in result] == [
        0,
        0,
        len(PASSAGE),
        len(PASSAGE),
        len(texts[4]),
    ]


def test_removes_short_boilerplate_and_duplicate_short_texts(spark):
    pages = [
        (f"{generate_text(seed, 40)}!\n", generate_text(seed + 10, 40))
        for seed in (1, 2)
    ]
    texts = [f"{head}Home. Help. Log in.\n{tail}" for head, tail in pages]
    texts += [
        "Sold out",
        "Sold out",
        "Closed. Back soon.",
        "Closed.\nBack soon.",
        "Closed. Back soon. Ring twice.",
    ]
    result = collect_sorted_by_id(
        remove_repeated_sentences(make_documents_df(spark, texts))
    )
    assert [row.text for row in result] == [
        texts[0],
        "".join(pages[1]),
        texts[2],
        "",
        texts[4],
        "",
        texts[6],
    ]


def test_result_matches_sequential_reference(spark):
    base = generate_text(1, 300)
    passage = generate_text(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        replace_random_words(base, 4, 1),
        base,
        PASSAGE * 5,
        generate_text(3, 30_000),
    ]
    texts += [
        f"{generate_text(seed, 25)} {passage} {generate_text(-seed * 99, 25)}"
        for seed in range(10, 50)
    ]
    result = collect_sorted_by_id(
        remove_repeated_sentences(make_documents_df(spark, texts))
    )
    assert [
        (row.text, row.n_removed_sentences) for row in result
    ] == reference_sentence_dedup(texts)
    assert all(row.n_removed_sentences for row in result[-39:])


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    result = collect_sorted_by_id(
        remove_repeated_sentences(
            make_documents_df(spark, [PASSAGE] * 5, [7, 7, 7, 7, None])
        )
    )
    assert [row.text for row in result] == [PASSAGE] * 4 + [""]
