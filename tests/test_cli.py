"""The command line finds every job and rejects unknown ones."""

from __future__ import annotations

import pytest

from marketlake.__main__ import main


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
