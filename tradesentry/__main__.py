import sys

from tradesentry.cli import main

sys.exit(main())
