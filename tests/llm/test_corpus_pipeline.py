"""All stages of the corpus pipeline together, on a small corpus made up for the test."""

import random
import zlib

import numpy as np

import corpus_pipeline
from ledgerframe.llm.texts import load_tokenizer

WORDS = {
    "en": "the of and to house river morning with their which people water through would after light small green street window".split(),
    "de": "der und nicht haus fluss morgen mit ihre welche leute wasser durch nach licht klein straße fenster schön über möchte".split(),
}


def prose(rng, lang, n):
    words = [rng.choice(WORDS[lang]) + rng.choice(["", "", str(rng.randint(10, 9999))]) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 9]) for i in range(0, n, 9))


def test_stages_drop_what_they_should_and_nothing_else(spark, word_tokenizer, tmp_path):
    rng = random.Random(8)
    texts = {i: (prose(rng, lang, rng.randint(80, 400)), lang) for i, lang in enumerate(["en", "de"] * 30)}
    texts[5] = (prose(rng, "de", 6000), "de")  # longer than one sequence
    item, shared = prose(rng, "en", 60).replace("\n", " "), "All rights reserved by the makers of this page"
    kept = {i: text for i, (text, _) in texts.items()}
    kept[4] += "\n" + shared
    texts[4] = (kept[4], "en")
    own = prose(rng, "en", 120)
    texts[100], kept[100] = (f"{own}\n  {shared.upper()} ", None), own
    texts[101] = (texts[2][0].replace("\n", " ").upper(), "en")  # a copy in one line
    texts[102] = ("1234 -- 5678 !!!", "en")
    texts[103] = (None, "en")
    texts[104] = (f"{prose(rng, 'en', 90)} {item} {prose(rng, 'en', 90)}", "en")  # holds a benchmark item
    rows = [(i, text, lang, "web", len(text or "")) for i, (text, lang) in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    pieces = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces.setdefault(row.doc_id, []).append(row)
    assert pieces.keys() == kept.keys()
    for doc_id, found in pieces.items():
        ids = np.array([*load_tokenizer(word_tokenizer).encode(kept[doc_id], add_special_tokens=False).ids, 1], "<u4")
        found.sort(key=lambda r: r.start)
        assert [r.start for r in found] + [len(ids)] == [0, *np.cumsum([r.length for r in found])]
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in found)
    assert len(pieces[5]) > 1
