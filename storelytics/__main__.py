"""``python -m storelytics <job> <root>``: run one job (see :mod:`storelytics.cli`)."""

from storelytics.cli import main

if __name__ == "__main__":
    main()
