from slotdraw.cli import main

main()
