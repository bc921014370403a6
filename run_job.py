"""Entry point for spark-submit. Takes the same arguments as ``python -m floorcost``."""

from floorcost.__main__ import main

if __name__ == "__main__":
    main()
