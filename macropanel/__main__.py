"""Entry point for `python -m macropanel`."""

from macropanel.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
