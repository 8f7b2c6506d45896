import ast
import pathlib

import tablecraft

ROOT = pathlib.Path(tablecraft.__file__).resolve().parent


def _imports(path):
    tree = ast.parse(path.read_text())
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            yield from (a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            yield node.module


def test_package_layout():
    for sub in ("operators", "sources", "functions", "plans", "streaming"):
        assert (ROOT / sub / "__init__.py").exists()
