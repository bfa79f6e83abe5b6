from tillsight.cli import main

main()
