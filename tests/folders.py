"""Where the test tables lie: folders under the one that TEST_DATA_DIR names."""

from __future__ import annotations

import os


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
