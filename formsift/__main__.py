from formsift.cli import main

main()
