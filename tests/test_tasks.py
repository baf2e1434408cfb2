"""Tests that objects sent to tasks deserialize without the package installed on the executors."""

from __future__ import annotations

import pickle
import subprocess
import sys
from types import SimpleNamespace

from queueframe.broker.client import Backoff
from queueframe.tasks import broadcast


def test_broadcast_object_deserializes_without_package_installed(tmp_path):
    fake_session = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    script = "import pickle, sys; sys.modules['queueframe'] = None; print(pickle.load(sys.stdin.buffer).seconds(3))"
    payload = broadcast(fake_session, Backoff(first_seconds=1))
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=payload, cwd=tmp_path
        ).strip()
        == b"4"
    )
