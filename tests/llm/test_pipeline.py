"""All stages of the corpus pipeline on made-up texts, odd rows included."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from ratewise.llm.pieces import decode_pieces, read_model


def test_every_stage_takes_what_the_one_before_kept(spark, tmp_path):
    random = np.random.default_rng(3)
    words = ("the old man went down to the river each morning and looked at water while a neighbour brought "
             "fresh bread they spoke about weather harvest children who studied in town").split()

    def story(length=12):
        return " ".join(" ".join(random.choice(words, 11)).capitalize() + "." for _ in range(length))

    texts = [story() for _ in range(60)]
    texts += [texts[0], texts[1].replace(" ", "  "), texts[2] + " The end.", None, "", " \n",
              "BUY!! NOW!! $$$ *** CHEAP!! " * 40, "é" * 3000]
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 4}", len(t or ""), "clash", 0.5) for i, t in enumerate(texts)]
    rows.append((None, story(), "en", "src1", 5, "clash", 0.5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "digest string, quality double")
    ids = [{r.doc_id for r in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name.replace(" ", "-"))
        stage(spark, docs, "").write.parquet(path)
        columns, docs = docs.columns, spark.read.parquet(path)
        ids.append({r.doc_id for r in docs.collect()})
        assert ids[-1] <= ids[-2] and (name == "pieces" or docs.columns == columns)
    good, distinct, dissimilar = ids[1:4]
    assert set(range(60)) <= good and not good & {63, 64, 65, 66}
    assert len(distinct & {0, 60}) == 1 and len(distinct & {1, 61}) == 1
    assert len(dissimilar & {2, 62}) == 1 and None in dissimilar
    decoded = {r.doc_id: r.text for r in decode_pieces(docs, read_model()).collect() if r.doc_id is not None}
    assert decoded and all(texts[i] == t for i, t in decoded.items())
