"""Test the pipeline end to end on a synthetic corpus that exercises all five stages."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    generate_text,
    encode_reference_ids,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import collect_tuples
from tillbook.llm import queries
from tillbook.workspace import stage


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    # The toxic term and the email address are synthetic.
    toxic_ids = set(range(0, 200, 5))
    texts = [
        generate_text(rng, 60) + " grobnitz" * 3 * (n in toxic_ids) for n in range(200)
    ]
    texts += [
        texts[1],
        f"{generate_text(rng, 60)} Write to ilsa@post.example today.",
        None,
        "",
    ]
    rows = [(n, text, "large" if n < 150 else None) for n, text in enumerate(texts)]
    sf_dir = write_corpus(
        tmp_path, [*rows, rows[2]], [(n, int(n in toxic_ids)) for n in range(150)]
    )
    docs = add_conflicting_columns(queries.read_table(spark, sf_dir, "documents"))
    results = [docs.selectExpr("*", "bigint(length(text)) AS n_chars")]
    for _, stage_fn in corpus_pipeline.STAGES:
        results.append(stage(stage_fn(spark, results[-1], sf_dir)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    non_toxic, deduplicated, redacted, mixed = (
        collect_tuples(df[["doc_id", "text"]]) for df in results[1:-1]
    )
    assert dict(non_toxic).keys() == set(range(204)) - toxic_ids
    assert sorted(doc_id for doc_id, _ in deduplicated) == sorted(
        dict(non_toxic).keys() - {200, 203}
    )
    redacted_text = texts[201].replace("ilsa@post.example", "<EMAIL>")
    assert dict(redacted) == dict(deduplicated) | {201: redacted_text}
    copies = Counter(doc_id for doc_id, _ in mixed)
    assert set(mixed) <= set(redacted)
    assert {copies[n] for n in range(1, 150, 5)} == {0, 1}
    assert {copies[n] for n in range(151, 200, 5)} <= {2, 3}
    expected_ids = encode_reference_ids(
        queries.PACKING_TOKENIZER, (text for _, text in mixed), 2
    )
    token_counts = {
        doc_id: copies[doc_id] * len(ids)
        for (doc_id, _), ids in zip(mixed, expected_ids)
    }
    assert (
        dict(collect_tuples(results[-1].groupBy("doc_id").sum("length")))
        == token_counts
    )


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
