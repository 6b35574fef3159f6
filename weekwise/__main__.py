from weekwise.cli import main

main()
