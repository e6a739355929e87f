import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents_of(spark, tmp_path_factory):
    """Write (doc_id, text) rows as a documents table; returns its data folder."""

    def write(rows, **tables):
        root = tmp_path_factory.mktemp("data")
        full = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows]
        spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long").repartition(
            3
        ).write.parquet(f"{root}/documents.parquet")
        for name, df in tables.items():
            df.write.parquet(f"{root}/{name}.parquet")
        return str(root)

    return write
