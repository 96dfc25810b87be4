import sys

from quotekeep.cli import main

sys.exit(main())
