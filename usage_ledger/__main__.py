import sys

from usage_ledger.cli import main

sys.exit(main())
