import sys

from firsttry.cli import main

sys.exit(main())
