"""CLI entry point for ``python -m vetload`` and ``spark-submit``."""

from vetload.cli import main

if __name__ == "__main__":
    main()
