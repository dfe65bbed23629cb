import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, read_rows, write_documents


@pytest.fixture(scope="session")
def corpus(data_root, tmp_path_factory):
    """Return a folder of sf0.01 documents plus edge-case texts and one very long text, both with null lang and source."""
    extra_texts = [*EDGE_CASE_TEXTS, generate_text("long", 160_000)]
    rows = [{"doc_id": 10_000 + i, "text": text} for i, text in enumerate(extra_texts)]
    return write_documents(
        tmp_path_factory.mktemp("corpus"), read_rows(data_root / "sf0.01") + rows
    )


@pytest.fixture(scope="session")
def no_documents(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("no_documents"), [])
