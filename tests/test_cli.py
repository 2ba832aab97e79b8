"""The command line lists jobs and rejects unknown ones."""

import pytest

from stakelens.__main__ import main


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere", "/nowhere/out"])
