import sys

from tripflow.cli import main

sys.exit(main())
