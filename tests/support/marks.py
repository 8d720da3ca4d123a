import pytest


def parametrize_queries(query_names: str, cases: str = "sample odd"):
    """Parametrize a test over every query and dataset case, exposed through its ``result`` and ``data`` fixtures."""
    return pytest.mark.parametrize(
        ("name", "case"),
        [(name, case) for name in query_names.split() for case in cases.split()],
    )
