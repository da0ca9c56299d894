"""Entry point for ``python -m claimcast``, also usable as a ``spark-submit`` application file."""

from claimcast.cli import main

if __name__ == "__main__":
    main()
