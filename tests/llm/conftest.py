"""Text corpus fixtures."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture
def corpus_of(tmp_path) -> Callable[[Iterable[str | None]], str]:
    """Return a factory that writes texts to a ``documents`` table with sequential IDs from 0 and returns its directory."""

    def write_corpus(texts: Iterable[str | None]) -> str:
        rows = [
            {"doc_id": doc_id, "text": text, "source": "web"}
            for doc_id, text in enumerate(texts)
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
        return str(tmp_path)

    return write_corpus


@pytest.fixture(scope="session")
def sample_texts(small_dir) -> list[str]:
    return (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
