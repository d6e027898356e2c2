import sys

from usage_ledger.llm.cli import main

sys.exit(main())
