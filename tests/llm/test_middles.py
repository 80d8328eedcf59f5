"""Fill-in-the-middle texts against plain string cutting, and their way back."""

from hashlib import sha256

from pyspark.sql import functions as F

from karatflow.llm import fill_in_middle as fim


def plain(key, text):
    h = [int(sha256(f"1:{'' if key is None else key}".encode()).hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in text for s in fim.SENTINELS) or h[2] % 100 >= 90:
        return "plain", None, None, text or ""
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_arranged_and_restored(spark, folder, odd_docs, no_docs):
    # Made-up texts that hold or nearly hold a sentinel.
    marked = spark.createDataFrame([(i, t) for i, t in enumerate(["a <M> b", "<P", "M><", "<<S", "x"] * 20)], "doc_id bigint, text string")
    for docs in (spark.read.parquet(f"{folder}/documents.parquet"), odd_docs, marked):
        rows = fim.restore_documents(fim.fill_in_middle(docs)).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == plain(r.doc_id, r.text) and r.n == len(r.text or "")
            assert r.restored == (r.text or "")
            assert (r.output_sha256, r.restored_sha256) == (sha256(r.output.encode()).hexdigest(), sha256(r.restored.encode()).hexdigest())
    assert set(odd_docs.columns) <= set(fim.fill_in_middle(odd_docs.withColumn("form", F.lit(1))).columns)
    assert fim.middle_digests(no_docs).count() == 0


def test_piece_tables_cut_across_pieces():
    table = fim.PieceTable.of("héllo ") + fim.PieceTable.of("") + fim.PieceTable.of("wörld")
    for at in range(13):
        before, after = table.cut(at)
        assert (before.text(), after.text()) == ("héllo wörld"[:at], "héllo wörld"[at:]) and len(before) + len(after) == 11
