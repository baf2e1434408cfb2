"""Tests for moving directories with HadoopFileSystem."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from queueframe.storage.files import HadoopFileSystem


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_local_move_creates_parent_directories_without_hadoop(spark, tmp_path, scheme):
    fs = HadoopFileSystem(spark, f"{scheme}{tmp_path}")
    partition_path = "destination=ü a%20b:c/day=1/part=0"
    fs._fs = Mock(wraps=fs._fs)
    for name in ("first", "second"):
        (tmp_path / name / name).mkdir(parents=True)
    fs.move(f"{scheme}{tmp_path}/first", f"{scheme}{tmp_path}/{partition_path}")
    fs._fs.mkdirs.assert_not_called()
    with pytest.raises(OSError, match="Could not move"):
        fs.move(f"{scheme}{tmp_path}/second", f"{scheme}{tmp_path}/{partition_path}")
    assert [path.name for path in (tmp_path / partition_path).iterdir()] == ["first"]
