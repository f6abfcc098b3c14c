from vaultloom.cli import main

raise SystemExit(main())
