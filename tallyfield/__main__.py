from tallyfield.cli import main

main()
