from coinherit.cli import main

main()
