from zonepulse.cli import main

main()
