"""Small made-up tables for the text operators."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Documents from (doc_id, text) pairs, with the other columns of the table."""
    return spark.createDataFrame([(i, t, "en", "made up", None if t is None else len(t)) for i, t in rows], DOCUMENTS)


def save(frame, folder, name):
    frame.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, str(r)))


def prose(rnd, n, words=400):
    """``n`` made-up words drawn from a small vocabulary."""
    return " ".join(f"w{rnd.randrange(words)}" for _ in range(n))
