"""``python -m logflow <job> ...``: see :mod:`logflow.cli`."""

from logflow.cli import main

main()
