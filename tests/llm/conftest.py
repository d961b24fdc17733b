from __future__ import annotations

import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer


class _ExecutorUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "tripmart"
        ), f"a task would have to import {module}.{name}"
        return super().find_class(module, name)


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch) -> None:
    """Fail any test that serializes a function requiring tripmart to be installed on executors."""
    original_dumps = CloudPickleSerializer.dumps

    def dumps_with_import_check(serializer, value) -> bytes:
        pickled = original_dumps(serializer, value)
        if not isinstance(value, Broadcast):
            _ExecutorUnpickler(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_with_import_check)
