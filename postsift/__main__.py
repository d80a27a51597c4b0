from postsift.cli import main

main()
