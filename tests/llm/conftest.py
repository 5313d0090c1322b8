import pytest

from tests.llm.corpus import edge_case_rows
from tests.support import read_table


@pytest.fixture(scope="session")
def sample_rows(tiny) -> list[tuple]:
    """Return (doc_id, text) tuples from the smallest sample corpus, plus the edge-case rows."""
    return [
        (row["doc_id"], row["text"]) for row in read_table(tiny, "documents")
    ] + edge_case_rows()
