import sys

from stopclock.cli import main

sys.exit(main())
