from __future__ import annotations

import random

from corpus_pipeline import STAGES, run


def test_stages_hand_documents_on_and_all_texts_are_packed(spark, table, out_dir):
    draw = random.Random(4)
    text = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(120))
    rows = [(i, text(), "en", f"s{i % 2}", 0) for i in range(120)]
    for i in range(0, 60, 2):  # made-up insults in a quarter of the documents
        rows[i] = (i, rows[i][1] + " blorgax snarpix blorgax", "en", "s0", 0)
    rows += [(200 + i, rows[61][1], "en", "s1", 0) for i in range(5)] + [(300, rows[63][1] + " end", "en", "s1", 0), (301, None, None, None, None)]
    table(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{out_dir}/documents.parquet")
    table([(i, int(i < 60 and i % 2 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{out_dir}/labels.parquet")

    docs = spark.read.parquet(f"{out_dir}/documents.parquet")
    seen = []
    for name, stage in STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, out_dir)
        assert docs.columns == columns
        seen.append({r.doc_id for r in docs.collect()})
    clean = {r[0] for r in rows} - {i for i in range(0, 60, 2)}
    assert seen[0] == clean
    assert seen[1] == clean - set(range(200, 205))
    assert seen[2] <= seen[1] and len(seen[2]) >= len(seen[1]) - 1
    packed = {r.doc_id for r in run(spark, out_dir).collect()}
    assert packed == seen[3]
