"""Near-duplicate texts: what is stored on the way to the pairs."""

from __future__ import annotations

from jobmarket.operators import minhash


def test_shingles_are_kept_only_for_candidates(spark, monkeypatch):
    kept = []

    def checkpoint(df, plain=minhash.reliable_checkpoint):
        df = plain(df)
        if "_sh" in df.columns:
            kept.append(df.count())
        return df

    monkeypatch.setattr(minhash, "reliable_checkpoint", checkpoint)
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    rows = [(i, text(i)) for i in range(100)] + [(100, text(7) + " more"), (101, text(8)), (102, None), (103, "too short")]
    pairs = minhash.near_duplicate_pairs(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()
    assert sorted((r.id_a, r.id_b, round(r.similarity, 4)) for r in pairs) == [(7, 100, round(58 / 59, 4)), (8, 101, 1.0)]
    assert kept == [2]
